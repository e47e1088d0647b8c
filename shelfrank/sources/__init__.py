"""Readers and writers: tables, raw export text, stored stage text, catalogue."""
