SELECT * EXCLUDE (quoted_at) FROM vendor_offers ORDER BY offer_id LIMIT 100
