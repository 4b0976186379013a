"""The 43 risk feature columns of a withdrawal and the lookup tables used to compute them."""
