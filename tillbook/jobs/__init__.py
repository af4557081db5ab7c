"""Idempotent jobs that write tables. Each can be interrupted at any point and rerun without losing or duplicating rows."""
