"""Jobs for the product category tree, modeled as an adjacency list and as a closure table."""
