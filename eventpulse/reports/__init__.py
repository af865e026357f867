"""The dashboard panels and their longer-range variants."""
