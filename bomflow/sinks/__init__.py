"""Writers for the published outputs: ORC snapshot and history, catalog tables, search index."""
