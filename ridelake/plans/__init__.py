"""Business questions, audits and the bronze/silver/gold pipeline."""
