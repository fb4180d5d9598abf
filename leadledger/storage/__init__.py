"""Storage for job outputs: warehouse tables, dated snapshots and scratch space."""
