"""Data quality reports that show data owners the type, location and severity of issues."""
