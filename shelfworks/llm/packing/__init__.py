"""Pack documents into fixed-length training sequences, keeping similar documents adjacent."""
