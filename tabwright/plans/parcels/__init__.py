"""Jobs on the assessor's parcel table, which has one row per parcel."""
