SELECT offer_id, vendor_name, vendor_city, vendor_state, lead_time_days, base_price_inr, on_time_rate_pct, quoted_at
FROM vendor_offers WHERE product_name = 'Corrugated Shipping Carton 40x30x30 (KT-000001)'
