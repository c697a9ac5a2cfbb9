"""Layer builds (bronze, silver, gold), the warehouse refresh and the job catalogue."""
