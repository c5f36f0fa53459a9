"""Revenue, product and customer reports over landed lines."""
