"""Sources and sinks: fixed-schema table readers, event decoding, upserts, exports."""

from cargoscope.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
