"""The school's state tables and the incremental updates applied to them for each batch."""
