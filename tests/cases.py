"""Hand-computed matrix products: left operand, right operand and expected rows in output order."""

PRODUCTS = {
    "dense": (
        "0,0,1 0,1,2 1,0,3 1,1,4",
        "0,0,5 0,1,6 1,0,7 1,1,8",
        "0,0,19.0 0,1,22.0 1,0,43.0 1,1,50.0",
    ),
    "unmatched entries vanish": (
        "0,0,2 0,2,-1.5 1,5,9",
        "0,3,4 2,3,2 2,0,1 7,1,6",
        "0,0,-1.5 0,3,5.0",
    ),
    "disjoint operands": ("0,0,1", "1,0,1", ""),
    "empty operand": ("", "0,0,1", ""),
    "repeats add up": ("0,0,1 0,0,1 0,0,2", "0,0,3 0,0,4", "0,0,28.0"),
    "zeros stay": ("0,0,1 0,1,-1 1,0,0", "0,0,5 1,0,5", "0,0,0.0 1,0,0.0"),
    "non-finite values": (
        "0,0,Infinity 1,1,1e308 2,9,NaN",
        "0,0,0 1,1,10",
        "0,0,NaN 1,1,Infinity",
    ),
    "repeats of both signs meet infinity": (
        "0,0,Infinity",
        "0,0,1 0,0,-0.5 0,1,2 0,1,0 0,2,1 0,2,1",
        "0,0,NaN 0,1,NaN 0,2,Infinity",
    ),
    "huge repeats meet a small factor": (
        "0,0,0.25 1,0,0 2,0,1",
        "0,0,1e308 0,0,1e308",
        "0,0,5.0E307 1,0,0.0 2,0,Infinity",
    ),
    "no negative zero": ("0,0,0", "0,0,-1", "0,0,0.0"),
    "signed numeric order": (
        "10,0,1 2,0,1 -1,0,1",
        "0,10,1 0,2,1",
        "-1,2,1.0 -1,10,1.0 2,2,1.0 2,10,1.0 10,2,1.0 10,10,1.0",
    ),
    "number format": (
        "0,0,1",
        "0,0,1e7 0,1,0.0001 0,2,9999999 0,3,0.001",
        "0,0,1.0E7 0,1,1.0E-4 0,2,9999999.0 0,3,0.001",
    ),
}
