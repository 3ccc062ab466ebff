"""Bank warehouse: raw landing tables -> staging -> dimensions (with SCD2) -> fact -> mart."""
