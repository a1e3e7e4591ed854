"""Operations for preparing training text: near-duplicates, filters, mixing, sharding, archives."""
