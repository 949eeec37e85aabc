from kickabout.cli import main

main()
