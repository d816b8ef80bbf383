"""Jobs for home sales and their price estimation errors."""
