"""The vendor-by-brand summary builds and the queries answered over them."""
