"""Landed inputs turned into typed tables: API payloads, the file corpus, the ledger."""
