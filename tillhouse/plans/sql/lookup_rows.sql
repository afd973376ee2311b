SELECT kind, id, value FROM nds_lookup
