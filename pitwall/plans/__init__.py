"""Jobs and analyses composed from pitwall's operators."""
