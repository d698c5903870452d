"""JSON file ingestion: validation, the raw zone, schema drift and schema evolution."""
