"""Multi-target sync plans and ready-made jobs over folders of tables."""
