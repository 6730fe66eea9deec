"""Pipeline steps that transfer files and update a workspace's ledger."""
