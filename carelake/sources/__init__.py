"""Reading and writing the clinic tables, and generating synthetic ones."""
