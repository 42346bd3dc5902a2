"""DataFrame operators: filters, views, the lateness gate, reconciliation,
quality checks, fault transforms and reports."""
