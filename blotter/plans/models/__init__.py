"""The models built from the raw table: a staging view, a fact table and seven marts."""
