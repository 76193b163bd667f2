"""DataFrame-in, DataFrame-out transforms: parsing, staging, warehouse, reports, audits."""
