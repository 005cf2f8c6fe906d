"""Reading delivered trip files into one raw schema, and writing tables back."""
