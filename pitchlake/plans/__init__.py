"""End-to-end jobs that write tables: full builds, warehouse loads and incremental refreshes."""
