"""ETL pipelines that load sales through staging, the normalised layer, the star schema and the mart."""
