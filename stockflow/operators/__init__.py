"""Report operators over the inventory fact table and the order tables."""
