"""Jobs over the star: loading, checking, and answering sales questions."""
