"""Jobs: the entity catalogue, the delivery gate and ready-made reports."""
