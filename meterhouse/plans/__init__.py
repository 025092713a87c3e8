"""Warehouse layers and the batch jobs that build and maintain them."""
