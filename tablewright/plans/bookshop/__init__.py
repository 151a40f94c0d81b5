"""Jobs that normalize raw bookshop orders to third normal form (3NF)."""
