"""Reading and writing topic logs, span tables, span batches and text lines."""
