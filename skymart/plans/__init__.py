"""Jobs that read and write storage: staging, the warehouse load, and runnable queries."""
