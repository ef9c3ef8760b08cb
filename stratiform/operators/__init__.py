"""Generic DataFrame operators; none of them names a survey column."""
