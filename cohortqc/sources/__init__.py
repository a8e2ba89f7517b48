"""Readers and writers for tables, directory trees and interchange files."""
