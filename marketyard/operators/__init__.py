"""DataFrame operators: source order, pairing, conforming, integrity checks and upserts."""
