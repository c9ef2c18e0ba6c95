"""Writers for count tables and log document collections."""
