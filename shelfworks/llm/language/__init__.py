"""Language identification for whole texts and for spans within multilingual texts."""
