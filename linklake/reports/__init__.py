"""Read-only reports on pages, links, the ledger and the file stores."""
