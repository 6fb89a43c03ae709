"""Jobs that write to the warehouse: archiving, loading, recovery, corrections and running totals."""
