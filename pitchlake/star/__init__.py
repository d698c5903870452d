"""The star schema: ten dimension tables and two fact tables, flattened from the nested records."""
