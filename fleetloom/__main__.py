from fleetloom.cli import main

main()
