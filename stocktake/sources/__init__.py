"""Readers and writers for listings, directory pages, file lists and saved upload states."""
