"""DataFrame -> DataFrame operators shared by backfills and streaming batches."""
