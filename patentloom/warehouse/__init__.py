"""Cleaned warehouse tables: derivation from the sources, storage and incremental updates."""
