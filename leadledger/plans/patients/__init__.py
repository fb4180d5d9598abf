"""Lead-level and patient-level analysis."""
