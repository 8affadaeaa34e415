"""Map legacy codes to the target system's labels, users and entities."""
