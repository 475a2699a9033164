"""Load staged rows into the relational model: cleaning, key generation and merging into existing tables."""
