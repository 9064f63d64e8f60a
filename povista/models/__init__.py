"""Models: the late-delivery classifier and the ghost-order isolation forest."""
