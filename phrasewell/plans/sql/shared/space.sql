\s\p{Z}\x0b\x1c-\x1f\x{85}
