"""Readers and writers: declared tables, sequence and profile files, versioned outputs."""
