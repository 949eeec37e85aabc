"""The shop's customers, products and insert log."""
