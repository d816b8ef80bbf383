"""Jobs for the mall customer dataset."""
