"""Readers for the bank's stored tables, CSV drops, document files and JDBC."""

from ledgerline.sources.tables import read_table, read_card_feed, SCHEMAS

__all__ = ["read_table", "read_card_feed", "SCHEMAS"]
