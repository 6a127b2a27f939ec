"""Statistical models fitted on the stored orders."""
