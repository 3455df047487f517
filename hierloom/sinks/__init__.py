"""Writers of the pipeline's zones and exports."""

from hierloom.sinks.writers import (
    CSV_TEXT,
    csv_texts,
    export_csv,
    export_csv_folders,
    rebalanced,
    replace_export_hours,
    replace_hours,
    replace_partitions,
    write_partitioned,
    write_snapshot,
)

__all__ = ["CSV_TEXT", "csv_texts", "export_csv", "export_csv_folders", "rebalanced", "replace_export_hours", "replace_hours",
           "replace_partitions", "write_partitioned", "write_snapshot"]
