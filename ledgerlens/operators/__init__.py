"""``DataFrame -> DataFrame`` transforms over the ledger and its derived tables."""
