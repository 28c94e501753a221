"""Generic DataFrame operators; none of them knows the study's column names."""
