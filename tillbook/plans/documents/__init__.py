"""Build, export, refresh and query the four nested document collections."""
