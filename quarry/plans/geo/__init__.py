"""Boundary geometry jobs: parse, repair and project border features."""
