"""Data quality reports for data stewards. They flag suspect records without modifying them."""
