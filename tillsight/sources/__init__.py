"""Reading and writing tables: Parquet inputs, CSV drops and exports, synthetic data."""
